"""Document corpus preprocessing for language model training.

Every operator takes a DataFrame with a `text` column, and most also require an integer `doc_id`.
Unless documented otherwise, an operator returns one row per input row with its output columns
added. These overwrite input columns of the same name, and all other columns pass through.
Nothing else in the library imports this package.
"""
