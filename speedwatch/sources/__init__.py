"""Readers, decoders, encoders and writers for the tables and streams the jobs use."""
