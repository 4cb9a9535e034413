"""Mock API data for six creatures, small enough to calculate every data mart by hand."""

BASE_URL = "https://tiny.example/api/"

TYPES = {
    "fire": ["a", "b", "c"],
    "water": ["c", "c-alt"],
    "grass": ["a", "e"],
    "ghost": ["d"],
    "void": [],
}
MOVES = {
    "tackle": ["a", "b", "c"],
    "ember": ["a", "b"],
    "splash": ["c", "c-alt"],
    "hex": ["d"],
    "unused": [],
}
STATS = {
    "a": {"vigor": 20, "might": 25},
    "b": {"vigor": 30, "might": 30},
    "c": {"vigor": 100, "might": 9},
    "c-alt": {"vigor": 40, "might": 20},
    "d": {"vigor": 5},
    "e": {},
}
GENERATIONS = {
    "generation-i": [1, 2],
    "generation-ii": [3],
    "generation-iii": [],
    "generation-ix": [4],
}
SPECIES = {1: ["a"], 2: ["b"], 3: ["c", "c-alt"], 4: ["d"]}


def build_documents(base_url=BASE_URL):
    """Return all API documents, keyed by URL."""

    def build_link(resource, name):
        return {"name": str(name), "url": f"{base_url}{resource}/{name}/"}

    def build_members(names):
        return [{"creature": build_link("creature", name)} for name in names]

    resources = {
        "type": {
            name: {"creature": build_members(names)} for name, names in TYPES.items()
        },
        "move": {
            name: {
                "learned_by_creature": [
                    build_link("creature", learner) for learner in learners
                ]
            }
            for name, learners in MOVES.items()
        },
        "creature": {
            name: {
                "stats": [
                    {"base_stat": power, "stat": build_link("stat", stat)}
                    for stat, power in stats.items()
                ]
            }
            for name, stats in STATS.items()
        },
        "generation": {
            name: {
                "creature_species": [
                    build_link("creature-species", species_id)
                    for species_id in species_ids
                ]
            }
            for name, species_ids in GENERATIONS.items()
        },
    }
    pages = {
        build_link("creature-species", species_id)["url"]: {
            "varieties": build_members(SPECIES[species_id])
        }
        for species_id in SPECIES
    }
    for resource, entries in resources.items():
        links = [build_link(resource, name) for name in entries]
        pages[base_url + resource] = {"count": len(links), "results": links[:2]}
        pages[f"{base_url}{resource}?offset=0&limit={len(links)}"] = {
            "count": len(links),
            "results": links,
        }
        pages.update(
            {
                build_link(resource, name)["url"]: {"name": name, **body}
                for name, body in entries.items()
            }
        )
    return pages
