"""Corpus preparation for language-model training data.

Each module is one operator on a documents (or pages) table; ``plans`` holds
the jobs that read a data folder.  Nothing else in the library imports this
package.
"""
