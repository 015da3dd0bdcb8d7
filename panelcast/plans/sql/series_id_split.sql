-- Store, department and date parsed back from each submission id.
SELECT Id,
       TRY_CAST(split_part(Id, '_', 1) AS BIGINT) AS Store,
       TRY_CAST(split_part(Id, '_', 2) AS INTEGER) AS Dept,
       TRY_CAST(split_part(Id, '_', 3) AS DATE) AS Date
FROM submission_template
