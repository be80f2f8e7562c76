-- uses: fetched_projects
SELECT * EXCLUDE (age, is_newest) FROM fetched_projects WHERE is_newest
