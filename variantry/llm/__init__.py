"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Document operators read the columns ``doc_id`` (an integer) and ``text``; web page operators read
``page_id``, ``url`` and ``html``. Unless its docstring says otherwise, each operator follows this contract:

- It returns every input row with its output columns added. An input column with the same name as an
  output column is overwritten; all others pass through unchanged, regardless of name.
- Null text or html is treated as empty, and text is never truncated for processing.
- IDs may be null or duplicated. Each row is still evaluated on its own text, and null IDs sort last.
- Empty input produces empty output with the usual schema.
"""
