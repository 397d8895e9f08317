WITH carried AS (
    SELECT *, $first_day(competencia) + to_months(delay_months) AS extract_month
    FROM $reporting_delay
), covered AS (
    SELECT *,
        date_diff(
            'month', $first_day(competencia), max(extract_month) OVER (PARTITION BY source)
        )::INTEGER AS age_months
    FROM carried
    QUALIFY $first_day(competencia) >= min(extract_month) OVER (PARTITION BY source)
), steps AS (
    SELECT source, age,
        sum(if(delay_months <= age, records, 0))
            / nullif(sum(if(delay_months <= age + 1 OR age = 11, records, 0)), 0) AS known_share
    FROM covered JOIN range(12) AS ages(age) ON age_months > age
    GROUP BY ALL
), open_months AS (
    SELECT source, competencia, age_months, sum(records)::BIGINT AS records
    FROM covered
    WHERE age_months BETWEEN 0 AND 11
    GROUP BY ALL
), completed AS (
    SELECT *,
        (
            SELECT product(known_share)
            FROM steps
            WHERE steps.source = open_months.source AND age >= age_months
        ) AS completeness
    FROM open_months
)
SELECT *, records / nullif(completeness, 0) AS expected_records FROM completed
