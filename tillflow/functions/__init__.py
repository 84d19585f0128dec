"""Column expressions. None of them needs Python at run time or depends on the session time zone."""
