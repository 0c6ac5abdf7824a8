"""Site-specific configuration of the business rules."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class FcrRules:
    """Eligibility rules for first-contact resolution (FCR).

    Values are case-system labels with accents removed. Matching is case-insensitive.
    """

    channels: tuple[str, ...] = ("chat", "voz")
    case_types: tuple[str, ...] = (
        "aclaracion",
        "peticiones",
        "quejas",
        "reclamos",
        "registro",
        "seguridad",
    )
    excluded_subtypes: tuple[str, ...] = ("seguimiento y/o solucion de pqr",)
    excluded_call_types: tuple[str, ...] = ("contacto salida",)
    # Non-resolution reasons that are outside the agent's control.
    excluded_motives: tuple[str, ...] = (
        "cliente no continua en la interaccion/chat",
        "se contacta tercero",
        "fuera de horario",
    )
    # Mailbox, fraud and outbound queues, where cases cannot be resolved during the contact.
    excluded_skills: tuple[str, ...] = (
        "buzon_tienda_online",
        "buzon_clientes",
        "buzon_empresas",
        "buzon_tienda_aliados",
        "buzon_proteccion_de_datos",
        "personas_back office_outbound",
        "empresas_back office_outbound",
        "personas_tentativa_de_fraude",
        "empresas_tentativa_de_fraude",
        "monitoreo_voz_outbound",
        "monitoreo_digital_outbound",
        "monitoreo_digital _outbound",
        "negocios_comprobante",
        "personas_voz_outbound personas",
        "empresas_voz_outbound empresas",
    )


@dataclass(frozen=True)
class Settings:
    """Configuration for a pipeline run.

    The defaults keep metrics comparable with the existing reports. Each option from ``tidy_keys``
    onward corrects one known data quality issue in those reports, and therefore changes the results.

    Attributes:
        as_of: The reporting date used to compute the age of open cases. It is never read from the
            system clock, so reruns are reproducible; the CLI passes the current date.
        zone: The local time zone of the contact centre.
        fcr: Eligibility rules for first-contact resolution.
        leaver_statuses: Staff whose status contains one of these words are treated as leavers.
        roster_key: The column of the staff dimension that identifies an employee.
        first_seen_contacts: Keep the first exported version of each contact instead of the latest.
        tidy_keys: Normalize padding, accents and case when matching logins, names and queues.
        one_row_per_case: Deduplicate cases to their latest export instead of keeping one row per export.
        chronological_comments: Sort comments by timestamp instead of by their raw date string.
        pool_unidentified: Group each day's contacts that have no customer ID as a single customer. When
            disabled, they are excluded from repeat-contact metrics.
        test_reasons: Level-3 reasons whose contacts are excluded from repeat-contact metrics.
        test_customers: Customer IDs whose contacts are excluded from repeat-contact metrics.
        local_sale_times: Convert timezone-aware sale timestamps to local time, consistent with case timestamps.
        best_case_only: Keep only the best-matching case per sale in the feed tables instead of one row per case.
    """

    as_of: date = date(2024, 4, 10)
    zone: str = "America/Bogota"
    fcr: FcrRules = FcrRules()
    leaver_statuses: tuple[str, ...] = ("retiro", "abandono")
    roster_key: str = "corporate_email"
    first_seen_contacts: bool = False
    tidy_keys: bool = False
    one_row_per_case: bool = False
    chronological_comments: bool = False
    pool_unidentified: bool = True
    test_reasons: tuple[str, ...] = ()
    test_customers: tuple[str, ...] = ()
    local_sale_times: bool = False
    best_case_only: bool = False


DEFAULTS = Settings()
