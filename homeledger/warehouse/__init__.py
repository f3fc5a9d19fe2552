"""Data model, storage and merge logic for the four-table warehouse."""
