"""Fixed labels used when scraping the helmet-law table."""

# The 50 US states and the District of Columbia in alphabetical order; the law
# table lists one row per jurisdiction in this order, so row i is STATE_NAMES[i].
STATE_NAMES = (
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado",
    "Connecticut", "Delaware", "District of Columbia", "Florida", "Georgia",
    "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa", "Kansas", "Kentucky",
    "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan", "Minnesota",
    "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada", "New Hampshire",
    "New Jersey", "New Mexico", "New York", "North Carolina", "North Dakota",
    "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island",
    "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
)

# Column headers of the scraped law table, in order.
LAW_HEADERS = (
    "State",
    "Required to wear helmet",
    "Motorcycle-type vehicles not covered",
    "Footnotes",
)

# Lower-case column names of the typed law table, in the same order.
LAW_COLUMNS = (
    "state",
    "required_to_wear_helmet",
    "motorcycle_type_vehicles_not_covered",
    "footnotes",
)
