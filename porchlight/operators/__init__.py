"""DataFrame-to-DataFrame operators.

Operators on listing and sale records cast the columns they need, so they accept both raw and
cleaned tables.
"""
