-- Every probe checked against the side lines.
WITH checked AS (
    SELECT *, EXISTS (FROM side_lines WHERE contains(line, probe)) AS found FROM lookup_probes
)
SELECT probe_id, found, if(found, probe, '"' || probe || '"  not in cache file') AS answer FROM checked
