"""Sources and sinks: landed tables, topics, the training file and output folders."""
