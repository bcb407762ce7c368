"""Table definitions for the star schema, its raw inputs and change feeds, and the Data Vault."""
