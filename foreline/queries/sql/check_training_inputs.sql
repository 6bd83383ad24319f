-- The nulls in the required columns of the prepared inputs.
-- uses: members_by_plan, care_gaps_by_center, utilization_by_center
WITH nulls AS (
    SELECT 'members_by_plan' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM members_by_plan
    UNION ALL BY NAME
    SELECT 'care_gaps_by_center' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM (SELECT fqhc, gap_month, member_count FROM care_gaps_by_center)
    UNION ALL BY NAME
    SELECT 'utilization_by_center' AS relation, count(*) - count(COLUMNS(*)) AS "\0"
    FROM utilization_by_center
)
SELECT relation, column_name, 'not_null' AS check_name, failures
FROM nulls UNPIVOT (failures FOR column_name IN (* EXCLUDE (relation)))
