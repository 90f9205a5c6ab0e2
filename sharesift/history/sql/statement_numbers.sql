-- One row per ticker and period, with its date and numbers read from the text.
SELECT DISTINCT ticker, period_pos, fiscal_year,
       CASE WHEN strftime(try_strptime(reporting_date, '%d %b %Y'), '%d %b %Y') = reporting_date
            THEN try_strptime(reporting_date, '%d %b %Y')::DATE END AS reporting_date,
       try_cast(replace(regexp_extract(COLUMNS(* EXCLUDE (ticker, period_pos, fiscal_year, reporting_date)),
                                       '^[+-]?(\d+|\d{1,3}(,\d{3})+)(\.\d+)?$'), ',', '') AS DOUBLE)
FROM yearly_statements
