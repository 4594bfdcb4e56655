"""The incident models, reports and jobs, each a function over DataFrames."""
