"""Surveillance logic, expressed as DataFrame transformations.

Input and output locations are handled by :mod:`floodpulse.jobs`, never by plans. Raw input schemas
are declared in :mod:`floodpulse.schemas`.
"""
