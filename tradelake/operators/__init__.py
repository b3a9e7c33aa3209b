"""``DataFrame -> DataFrame`` transforms that the queries compose."""
