-- Snapshot rows without exact repeats.
SELECT DISTINCT * FROM view_snapshots
