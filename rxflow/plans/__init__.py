"""The claims job's reports and quality views, as functions of DataFrames."""
