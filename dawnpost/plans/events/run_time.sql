-- The instant that a run is about.
SELECT TIMESTAMP '2024-03-10 12:30:00' AS as_of
