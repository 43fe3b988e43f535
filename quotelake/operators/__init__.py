"""DataFrame -> DataFrame building blocks of the collector and its reports."""
