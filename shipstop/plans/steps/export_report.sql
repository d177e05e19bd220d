SELECT nullif(COLUMNS(*), '') FROM open_report
