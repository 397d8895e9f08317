"""Text corpus preprocessing for language-model training.

Each module implements one DataFrame transformation, and :mod:`floodpulse.llm.queries`
applies them to a directory of tables. Nothing else in the library depends on this package.
"""
