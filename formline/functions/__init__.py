"""Column expressions. All use Spark's built-in functions and run in the JVM.

Building a ``Column`` takes several JVM calls per operator, which adds up to seconds for a parser. The resulting
expression is immutable and not bound to a DataFrame, so functions that build large expressions are decorated with
``@cache`` throughout the library. Only the expressions are cached, not data.
"""
