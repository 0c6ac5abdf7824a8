-- The expressions of this package, for the SQL definitions of the jobs.
CREATE MACRO trimmed(arg) AS regexp_replace(arg, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g');
CREATE MACRO folded(arg) AS
    replace(replace(replace(translate(strip_accents(arg), 'øØ' || chr(160), 'oO '), 'ß', 'ss'), 'æ', 'ae'), 'Æ', 'AE');
CREATE MACRO titled(arg) AS
    list_reduce(regexp_extract_all(arg, '\pL+|\PL+'), lambda done, run: done || upper(run[1]) || lower(run[2:]), '');
CREATE MACRO plain(arg) AS folded(trimmed(arg));
CREATE MACRO tidy(arg) AS titled(plain(arg));
CREATE MACRO present(arg) AS coalesce(trimmed(arg) NOT IN ('', '-'), false);

CREATE MACRO digits(arg) AS nullif(regexp_extract(trimmed(arg), '^[+-]?\d{1,15}(\.\d+)?$'), '');
CREATE MACRO as_number(arg) AS CAST(digits(arg) AS DOUBLE);
CREATE MACRO as_exact(arg) AS CAST(digits(arg) AS DECIMAL(30, 12));
CREATE MACRO as_whole(arg) AS CAST(trunc(as_exact(arg)) AS BIGINT);
CREATE MACRO as_money(arg) AS coalesce(as_exact(replace(regexp_replace(arg, '[$.]', '', 'g'), ',', '.')), 0);
CREATE MACRO as_cents(arg) AS
    CAST(CASE WHEN abs(arg) % 0.02 = 0.005 THEN arg - sign(arg) * 0.005 ELSE round(arg, 2) END AS DECIMAL(18, 2));
CREATE MACRO as_score(arg) AS CASE WHEN as_number(arg) IN (1, 2, 3, 4, 5) THEN as_number(arg) END;

CREATE MACRO day_first_date(arg) AS
    CAST(try_strptime(regexp_extract(trimmed(arg), '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y') AS DATE);
CREATE MACRO day_first_time(arg) AS
    try_strptime(regexp_extract(trimmed(arg), '^\d\d?/\d\d?/\d{4} \d\d?:\d\d$'), '%d/%m/%Y %H:%M');
CREATE MACRO wall_time(arg) AS
    try_strptime(
        replace(regexp_extract(
            trimmed(arg), '^(\d{4}-\d\d-\d\d($|[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?))(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?$', 1
        ), 'T', ' '),
        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M', '%Y-%m-%d']
    );
CREATE MACRO mixed_time(arg) AS
    coalesce(
        wall_time(arg) - coalesce(TRY_CAST(ltrim(regexp_extract(trimmed(arg), '[+-]\d\d:\d\d$'), '+') AS INTERVAL),
            INTERVAL 0 HOUR),
        try_strptime(
            regexp_extract(trimmed(arg), '^\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?$'),
            ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M', '%m/%d/%Y', '%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y']
        )
    );
CREATE MACRO local_time(arg) AS arg - INTERVAL 5 HOUR;
CREATE MACRO month_of(arg) AS CAST(date_trunc('month', arg) AS DATE);
CREATE MACRO as_hours(arg) AS round_even(epoch(arg) / 3600 * 100, 0) / 100 + 0.0;
