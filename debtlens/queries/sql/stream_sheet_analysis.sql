SELECT * FROM full_analysis
