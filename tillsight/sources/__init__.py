"""Readers and writers for delivered files, feeds, the store, exports and external databases."""
