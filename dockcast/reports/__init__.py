"""Analysis reports for data and model decisions. They return small DataFrames and do not publish any output."""
