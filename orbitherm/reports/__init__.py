"""Dashboard data, audits and analyses. Each function takes DataFrames and returns a DataFrame."""
