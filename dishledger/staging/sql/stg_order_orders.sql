-- uses: staged_documents
SELECT * EXCLUDE (collection) FROM staged_documents WHERE collection = 'order_docs'
