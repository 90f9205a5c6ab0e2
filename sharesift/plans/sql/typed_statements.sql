-- uses: drop_empty_rows, statement_numbers
SELECT * EXCLUDE (numbers, texts), (texts - numbers - (reporting_date IS NOT NULL)::INT)::INT AS bad_cells
FROM (SELECT *, list_count([*COLUMNS(* EXCLUDE (ticker, period_pos, fiscal_year, reporting_date))]) AS numbers
      FROM statement_numbers)
JOIN (SELECT DISTINCT ticker, period_pos,
             list_count([*COLUMNS(* EXCLUDE (ticker, period_pos, fiscal_year))]) AS texts
      FROM drop_empty_rows) USING (ticker, period_pos)
