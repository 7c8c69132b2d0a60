-- Valid readings with every column.
SELECT * FROM readings WHERE fsc_a BETWEEN 0 AND 150000 AND ssc_a BETWEEN 0 AND 150000
