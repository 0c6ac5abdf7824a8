SELECT questionnaire, sessionid AS session_id, agentname AS agent_name, queue,
    CASE WHEN trimmed(updatedat) LIKE '%T%.%Z' THEN CAST(wall_time(updatedat) AS DATE) END AS survey_date,
    question0 AS consent,
    CASE questionnaire WHEN 2 THEN question1 WHEN 3 THEN question2 ELSE question3 END AS satisfaction,
    CASE questionnaire WHEN 2 THEN question2 END AS ease,
    CASE questionnaire WHEN 3 THEN question1 WHEN 4 THEN question2 END AS empathy,
    CASE questionnaire WHEN 4 THEN question1 ELSE question3 END AS solved,
    question4 AS comment_consent, question5 AS customer_comment, source_file, file_date, row_no
FROM surveys
WHERE questionnaire IN (2, 3, 4)
QUALIFY row_number() OVER (PARTITION BY questionnaire, sessionid ORDER BY (file_date, source_file, row_no) DESC) = 1
