"""feedscope: named-entity counting over feed posts, built on Spark DataFrames.

The library reads subscription manifests, landed feed downloads and post tables,
matches post text against typed word lists and reports entity rankings, totals by
type, processing statistics and rejected inputs.  Every operator is a
``DataFrame -> DataFrame`` function, so the plans stay declarative and Catalyst
chooses the physical strategy.
"""

__version__ = "0.1.0"

# The entity types in report order; the last row of a type summary is the total.
ENTITY_TYPES = (
    "Person",
    "Organization",
    "University",
    "Place",
    "Technology",
    "ProgrammingLanguage",
)

# Word-list file names and the entity type each one feeds.  Technology has no list.
WORD_LIST_TYPES = {
    "people.txt": "Person",
    "organizations.txt": "Organization",
    "universities.txt": "University",
    "places.txt": "Place",
    "languages.txt": "ProgrammingLanguage",
}
