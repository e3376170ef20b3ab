"""Jobs and ready-made queries that wire operators to the tables of a data folder."""
