-- Every probe followed by the sorted list of side numbers.
SELECT
    probe_id,
    probe || ': [' || (SELECT coalesce(string_agg(num, ', ' ORDER BY num), '') FROM side_numbers) || ']' AS enriched
FROM lookup_probes
