"""Declared schemas, typed reads and snapshot writes, the BOQ paste parser and load validation."""
