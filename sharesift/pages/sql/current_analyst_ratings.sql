-- uses: rating_columns
SELECT * EXCLUDE period FROM rating_columns WHERE period = 'Current'
