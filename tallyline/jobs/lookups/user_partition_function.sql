-- The number and the first of the side lines that contain each probe.
SELECT probe_id, count(line_no) AS matching_lines, min(line_no) AS first_line_no
FROM lookup_probes LEFT JOIN side_lines ON contains(line, probe)
GROUP BY probe_id
