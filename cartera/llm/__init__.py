"""Preparation of text corpora for training language models.

Each module holds one operator on tables of documents or pages; ``queries``
applies them to whole tables read from a folder.
"""
