SELECT dimension_name, business_key,
    CASE WHEN count(earlier.name) = 0 THEN 'INSERT' WHEN count(later.name) = 0 THEN 'DELETE' ELSE 'UPDATE' END AS change_type,
    if(change_type = 'UPDATE', list(name ORDER BY name), []) AS changed_columns
FROM dimension_values earlier FULL JOIN dimension_values_next later USING (dimension_name, business_key, name)
WHERE earlier.name ISNULL OR later.name ISNULL OR earlier.value IS DISTINCT FROM (later.value)
GROUP BY dimension_name, business_key
