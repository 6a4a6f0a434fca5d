"""Jobs that prepare and check text for training language models.

Each module holds one job over documents, web pages or vectors; ``queries``
applies them to a folder of tables.  Nothing else in the library imports this
subpackage.
"""
