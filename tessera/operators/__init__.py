"""DataFrame -> DataFrame operators over tiles, cells and logs."""
