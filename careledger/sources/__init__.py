"""Inputs and outputs: the document archive, the CSV feeds, the load audit, exports and batch maintenance."""
