"""Per-key event pattern matching, implemented with window functions and joins instead of an automaton.

Every matcher runs in batch mode by default. Given a ``MicroBatch``, it runs in streaming mode and
keeps only the events of unresolved matches as state.
"""
