"""DataFrame -> DataFrame operators for change capture."""
