"""Reading and writing: tables, landed pages, saved bases, exports and the checkpoint folder."""
