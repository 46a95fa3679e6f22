"""DataFrame operators.

All operators share the same column conventions: points have a ``features`` vector, samples add a ``label``, and center
sets have ``cluster_no`` and ``center``. The ``id_col`` argument names the id column and ``by`` the grouping columns.
"""
