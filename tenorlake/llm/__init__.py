"""Operators that transform documents, web pages and conversations into training data.

Each module implements one operator as DataFrame transformations. An operator reads only its
required input columns, so extra columns never cause name collisions.
"""
