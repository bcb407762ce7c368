"""Generic DataFrame operators for any table declared with the model's types."""
