SELECT area_key, license_key, count(*) AS journals, count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY area_key) AS total FROM journal_area_keys)
JOIN (
    SELECT DISTINCT journal_ids, lower(trim(unnest(string_split(license, ',')), white_space))
    FROM journals, rules
) AS offered(journal_ids, license_key) USING (journal_ids)
WHERE license_key <> ''
GROUP BY area_key, license_key
