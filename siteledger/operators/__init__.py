"""Table-wide jobs over BOQ lines, task trees, mirrors, edits, job cards, postings and attendance."""
