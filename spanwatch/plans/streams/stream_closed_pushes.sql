-- Where no message comes after its push has closed, these are the collector's pushes.
-- uses: collect_vessel_stream
SELECT * FROM collect_vessel_stream
