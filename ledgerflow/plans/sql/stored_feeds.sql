-- The typed feed tables as the loaders store them.
SELECT * FROM {table}
