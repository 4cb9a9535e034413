"""Jobs for landing files: header-based parsing, validation and cleanup."""
