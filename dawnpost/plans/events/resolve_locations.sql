-- uses: iana_zones
SELECT locations.*
FROM users JOIN locations USING (user_id, location)
WHERE tz IN (SELECT tz FROM iana_zones)
