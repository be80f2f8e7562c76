-- How a readable date and a readable time are written.
SELECT '\d{4}-\d\d-\d\d' AS date_pattern,
       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?'
           AS time_pattern
