-- uses: bronze_policies
WITH numbers AS (
    SELECT unnest(['age', 'yoj', 'income', 'home_val', 'car_age']) AS column_name, policy_id,
        unnest([age, yoj, income, home_val, if(car_age >= 0, car_age, NULL)]) AS number
    FROM bronze_policies
)
SELECT column_name, count(number) AS value_count, count(policy_id) - count(number) AS missing_count,
    (list(number ORDER BY number NULLS LAST))[(count(number) + 1) // 2] AS median_value,
    frozen_value::DOUBLE AS frozen_value
FROM (VALUES ('age', 45), ('yoj', 11), ('income', 53758), ('home_val', 160485), ('car_age', 8))
    AS frozen(column_name, frozen_value)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name, frozen_value
