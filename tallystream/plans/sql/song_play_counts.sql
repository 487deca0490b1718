WITH {plays}
SELECT * FROM counts
