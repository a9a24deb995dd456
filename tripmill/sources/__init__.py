"""I/O for landing files, persisted tables and the shared working directory."""
