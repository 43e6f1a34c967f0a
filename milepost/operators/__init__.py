"""Generic DataFrame operators, independent of offence and accident logic.

All operators return exact results and handle data skew from hot keys, such as vehicle id 0.
"""
