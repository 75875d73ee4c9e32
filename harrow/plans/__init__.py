"""Named jobs over a folder of tables, and standalone jobs with input and output locations."""
