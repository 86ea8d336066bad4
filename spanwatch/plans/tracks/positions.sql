-- The positions that tracks are made from, unless a statement names others.
SELECT * FROM vessel_positions
