"""Folder layout of one deployment's tables under a root folder."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    """Where each table of a deployment lives.

    * ``landing`` – landed envelope files (``year=/month=/day=/HHMM.json``)
    * ``bronze`` – append-only history, partitioned by ``fetch_date``
    * ``history`` – the versioned bronze history without repeated rows
    * ``quarantine`` – landed records that could not be loaded
    * ``loaded_files`` – envelope files already loaded into bronze
    * ``silver`` / ``tags`` / ``tagged`` – versioned silver tables
    * ``keyed_tags`` – skill tags that are updated in part (see ``sources.keyed``)
    * ``tag_state`` – the silver version and dictionary the tags were made from
    * ``gold`` – versioned marts, one folder each
    * ``quality`` – silver test results and failing values
    * ``checkpoints`` – streaming progress
    """

    root: str

    def _at(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def landing(self) -> str:
        return self._at("landing")

    @property
    def bronze(self) -> str:
        return self._at("bronze/vacancies")

    @property
    def history(self) -> str:
        return self._at("bronze/history")

    @property
    def keyed_tags(self) -> str:
        return self._at("silver/vacancy_skills_by_key")

    @property
    def quarantine(self) -> str:
        return self._at("bronze/quarantine")

    @property
    def loaded_files(self) -> str:
        return self._at("bronze/loaded_files")

    @property
    def silver(self) -> str:
        return self._at("silver/vacancies")

    @property
    def tags(self) -> str:
        return self._at("silver/vacancy_skills")

    @property
    def tagged(self) -> str:
        return self._at("silver/tagged_vacancies")

    @property
    def tag_state(self) -> str:
        return self._at("silver/_tag_state")

    @property
    def gold(self) -> str:
        return self._at("gold")

    @property
    def quality(self) -> str:
        return self._at("quality")

    @property
    def recommendations(self) -> str:
        return self._at("gold/recommendations")

    def checkpoint(self, name: str) -> str:
        return self._at(f"_checkpoints/{name}")
