-- The downloaded lines that hold a record.
-- uses: parsed_lines
SELECT * FROM parsed_lines WHERE status = 'record'
