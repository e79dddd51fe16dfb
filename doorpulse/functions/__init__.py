"""Row-level expressions that use only Spark SQL built-ins and run in the JVM.

Helpers that take and return ``str`` build SQL expressions for ``selectExpr``, ``where`` and ``exprs``.
"""
